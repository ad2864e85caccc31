"""tally: a PySpark engine for double-entry payment ledgers.

Modules:
    sources    -- typed readers for ledger tables and the change feed
    functions  -- column expressions shared by the operators (parsing, formats)
    operators  -- DataFrame-to-DataFrame building blocks
    plans      -- runnable jobs that read tables from a folder and return results
    streaming  -- Structured Streaming jobs over the change feed and command log
"""

__version__ = "0.1.0"
