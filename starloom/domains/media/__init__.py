"""Movies and TV shows: database dumps, vote-weighted ratings and daily popularity."""
