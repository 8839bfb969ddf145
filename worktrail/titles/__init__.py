"""Job title analytics: popularity rankings, spelling normalization and occupation rollups."""
