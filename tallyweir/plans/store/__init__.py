"""App-store event analytics: threshold-triggered leaderboards and ten-second error counts."""
