"""Structured Streaming jobs over delivered export lines.

Lines arrive as files of the export_lines layout in a landing folder, in
delivery order.  Each job reads them with a file stream, keeps its state in
Spark's checkpointed state store or in epoch-keyed tables, and can be stopped
and started again from its checkpoint without losing or repeating a batch.
The logic orders rows by (batch_id, line_id), so it does not matter how many
delivery batches one micro-batch holds.
"""
