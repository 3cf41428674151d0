"""Plans: the lazy star build, the load pipeline and its state."""
