"""Column expressions shared by the operators: number parsing, Avro framing,
time conversions, text splitting and delimited-field parsing.  All but the Avro
decoder are built-in Spark expressions, so they stay inside whole-stage codegen."""
