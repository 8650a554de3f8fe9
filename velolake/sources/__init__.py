"""I/O for warehouse tables, landed feed documents and logs."""
