"""Generic DataFrame operators, independent of the merchant schemas. Columns and rules are passed as parameters."""
