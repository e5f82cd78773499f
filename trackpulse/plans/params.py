"""Default parameters of the jobs when run over a folder of tables.

Evaluation times are always explicit; no job reads the clock except the live
leaderboard. The defaults point into the event-time span of the tables.
"""

AS_OF = "2025-06-20 20:00:30"      # dashboard evaluation time (UTC)
RANGE_LO = "2025-06-09 00:00:00"   # closed range for range reports (UTC)
RANGE_HI = "2025-06-15 23:59:59"
