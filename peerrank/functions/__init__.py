"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings and returns one for use in `selectExpr`, `where` or
`F.expr`. The panel datasets have dozens of columns, and a SQL string reaches the JVM in one Py4J
call, whereas the equivalent `Column` expression tree takes hundreds.
"""
