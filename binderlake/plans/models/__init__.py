"""Models that predict stats, prices and print eras."""
