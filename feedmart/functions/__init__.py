"""Row-level rules, as Spark SQL expressions.

Every function takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``filter`` or ``expr``. Each rule is therefore sent to the JVM in a single call and runs in generated code.
"""
