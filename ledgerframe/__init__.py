"""ledgerframe: Spark jobs for a retail-bank ledger and for daily market bars.

The ledger side reports on accounts and payments, checks the bank schema's
rules as data-quality queries, applies bulk table changes with cascades, and
posts payments in order with overdraft rejection and balance history, in batch
or from a stream.  The market side turns daily bars of many tickers into lag
and indicator features, studies trends and correlations per ticker, and trains
and evaluates an up/down classifier with Spark doing the data-parallel work.

Every operator is a function from DataFrames to a DataFrame; the ``plans``
package holds the runnable jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
