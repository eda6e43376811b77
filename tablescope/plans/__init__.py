"""Domain reports composed from the operators, one module per data domain."""
