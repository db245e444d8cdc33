"""Planning reports: forecast risk, attendance drivers, team profiles and what-if scenarios."""
