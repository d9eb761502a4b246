"""The star schema: staging, facts and dimensions, and the jobs that build and maintain them."""
