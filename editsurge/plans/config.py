"""Run parameters of the jobs: the monthly dump window, thresholds, the live horizon.

Every job takes these as keyword arguments; the values here are the defaults used for
the March 2026 dump of the ``enwikinet`` wiki and its April change feeds.
"""

from __future__ import annotations

# History dump: the labelled month, both bounds inclusive, and its hourly grid.
MONTH_START = "2026-03-01 00:00:00"
MONTH_END = "2026-03-31 23:59:59"
GRID_END = "2026-03-31 23:00:00"

# Hot cells: at least this many edits by at least this many editors.
MIN_EDITS = 15
MIN_USERS = 2

# Label sheets: the earlier sheet carried onto new candidates, and the later one trained on.
PREVIOUS_SHEET = "v2"
CURRENT_SHEET = "v3"

# Windows: rolling width and exponential span in hours, burst width in minutes.
WINDOW = 6
SPAN = 6
BURST_WIDTH = 10

# The wiki served by the feeds, and its article base URL.
WIKI_DOMAIN = "en.wikinet.example"
WIKI_BASE = "https://en.wikinet.example"

# Live scoring: the scoring time and the trailing horizon.
LIVE_NOW = "2026-04-15 23:30:00"
HORIZON_HOURS = 16

# Seeds of the model searches.
FOREST_SEED = 4829
OTHER_SEED = 4583
