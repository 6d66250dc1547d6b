"""SQL expression builders for cleaning and deriving values.

Each takes and returns Spark SQL expression strings that use only built-in functions, so DataFrames
and catalog views can share the same logic and both benefit from JVM code generation.
"""
