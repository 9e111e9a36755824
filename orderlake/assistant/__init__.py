"""Text-to-SQL assistant: SQL generation, validation, execution and log analysis."""
