"""Writers: the warehouse folder of modelled tables, snapshots and the raw layer."""
