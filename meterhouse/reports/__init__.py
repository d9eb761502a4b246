"""Reports implemented as DataFrame transformations.

``trips`` holds fact rows, materialised or not, and ``zones`` is the zone dimension. Trips are
aggregated before joins wherever possible.
"""
