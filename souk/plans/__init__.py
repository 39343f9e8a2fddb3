"""Job plans over table folders: snapshot, ETL, reporting store and per-query jobs."""
