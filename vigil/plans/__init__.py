"""Use-case presets and the jobs that compose the operators into results."""
