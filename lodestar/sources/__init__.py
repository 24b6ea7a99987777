"""Readers and writers: landing tables, text part files, versioned tables and the text-model store."""
