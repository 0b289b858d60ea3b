"""Numeric, date and label column expressions for bid data. All run in the JVM, without Python UDFs."""
