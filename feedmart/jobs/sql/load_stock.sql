SELECT * EXCLUDE (purged, written) FROM loaded_snapshots WHERE NOT purged
