"""Built-in queries, each a function that takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a directory of landed tables. A query's `settings` default to
`context.QUERY_SETTINGS`, whose run date is the end of 2024. Each query builds its dependencies from
the landed tables, shares no state with other calls, and writes only to scratch space. Queries that
can be expressed in SQL have an equivalent `<query>.sql` file alongside them, loaded by
`peerrank.queries.statements`.
"""
