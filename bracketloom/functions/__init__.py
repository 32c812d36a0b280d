"""Column expressions that use only Spark's built-in functions.

Operands typed ``str`` are SQL expressions, including plain column names. Helpers that are applied to many
columns take SQL because each ``Column`` operator makes a JVM call, and that overhead adds up to
seconds for a wide plan.
"""
