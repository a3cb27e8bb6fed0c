"""cardwise: retail-banking card and loan analytics on Spark.

Every operator is a function from DataFrames to a lazy DataFrame. Catalyst
plans the whole query and the caller runs one action. Sources and sinks sit in
:mod:`cardwise.sources`, column-level rules in :mod:`cardwise.functions`,
relational operators in :mod:`cardwise.operators`, multi-table loads in
:mod:`cardwise.plans` and continuous jobs in :mod:`cardwise.streaming`.
:mod:`cardwise.jobs` binds each operator to the stored tables of a data folder.
"""

__version__ = "0.1.0"
