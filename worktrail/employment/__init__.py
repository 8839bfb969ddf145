"""Employment analyses: current jobs, employment spells and workforce size."""
