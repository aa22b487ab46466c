"""End-to-end jobs.

Each job takes a SparkSession and the folder of a landed export, or a
`Ledger` built another way (for example from raw text files), plus optional
parameters, and returns a lazy DataFrame.  Jobs whose purpose includes saving a
result write it first and return the saved table read back.
"""
