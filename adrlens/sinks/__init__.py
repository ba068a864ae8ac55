"""Writers for published results and CSV exports."""
