"""Reading and writing: upload listings and files, tables and file-backed topics."""
