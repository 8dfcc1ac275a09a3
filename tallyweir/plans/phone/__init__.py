"""Phone usage: sessions per app and hour, total time per app, and sessions of 30 to 60 minutes."""
