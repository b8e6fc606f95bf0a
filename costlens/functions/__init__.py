"""Column expressions shared by the operators: exact money, resource-id text and UTC time."""
