"""Reading and writing record logs, tables and materialised stores."""
