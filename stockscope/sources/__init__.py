"""Data sources and sinks: feed tables, workbooks, persisted results and temporary storage."""
