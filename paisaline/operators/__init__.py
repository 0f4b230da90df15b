"""Generic table operators, configured by column names."""
