"""Reports that aggregate flags into scores, summaries, dashboard views and historical analyses."""
