"""Jobs: operators wired over the landed tables, one function per report or job."""
