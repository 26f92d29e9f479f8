"""Game store listings and audiences: market analytics, snapshots and dimension history."""
