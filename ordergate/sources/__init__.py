"""Reading the shop tables and writing job outputs."""
