"""Dashboard chart datasets and the jobs that publish them."""
