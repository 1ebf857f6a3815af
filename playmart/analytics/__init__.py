"""Reports over staged events and trips, implemented as DataFrame transformations."""
