"""Column expressions for validation rules, monetary amounts and UTC time."""
