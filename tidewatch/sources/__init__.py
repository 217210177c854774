"""Where rows come from and where they go: stored tables, topics and files."""
