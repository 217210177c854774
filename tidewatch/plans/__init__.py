"""End-to-end jobs over stored tables.  Each ``*_query`` function takes a session
and the folder holding the tables and returns the result DataFrame; ``run_*``
functions also write their outputs (topics, quarantine tables)."""
