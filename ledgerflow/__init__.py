"""Spark analytics for transaction ledgers exported as comma-separated text.

Every transaction spends earlier outputs (its inputs) and creates new outputs.
The package reads the raw exports, types and cleans them, and answers questions
about activity over time, who funded an address, where its coins went next, data
quality, watched addresses and the ledger as a graph.  All work is expressed as
lazy Spark DataFrames; amounts are exact integer satoshis.
"""

from ledgerflow.ledger import Ledger

__all__ = ["Ledger"]
