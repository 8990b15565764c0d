"""The ten standard reports, their drill-downs, and dashboard extracts."""
