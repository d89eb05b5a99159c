"""Load plans: jobs that populate, incrementally update, repair and export the warehouse."""
