"""The medal star schema, its checks and report queries, composed from the operators."""
