"""Reading landed tables and the change feed; writing snapshots and marts."""
