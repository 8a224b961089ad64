"""Plans: the layered pipeline, backfills, replays, incremental refreshes and the jobs."""
