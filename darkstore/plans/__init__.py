"""Jobs that build and publish several datasets: order facts, refreshes, full analysis runs."""
