"""Reports on demand, stations and trips."""
