"""Table writers: versioned, atomically switched tables and exports."""
