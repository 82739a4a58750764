"""DataFrame operators: cleaning, profiling, gap filling, frames, models and evaluation."""
