"""Plans: scalable ordered computations and the named jobs users run."""
