"""The scoring profile: bands, keyword tiers, k and alert thresholds.

A profile is plain data, so a team can tune scoring without touching operator
code.  ``DEFAULT_PROFILE`` reproduces the standard 125-point score.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringProfile:
    # (upper bound inclusive, points) on monthly total cost, checked in order; else cost_else.
    cost_bands: tuple = ((3000.0, 40), (3500.0, 30), (4000.0, 20), (4500.0, 10))
    cost_else: int = 5
    # (lower bound inclusive, points) on floor area in m², checked in order; else area_else.
    area_bands: tuple = ((70.0, 20), (60.0, 15), (50.0, 15), (30.0, 10))
    area_else: int = 5
    # rooms >= room_many -> room_many_points; rooms == room_one -> room_one_points; else room_else.
    room_many: float = 2.0
    room_many_points: int = 15
    room_one: float = 1.0
    room_one_points: int = 5
    room_else: int = 3
    # Location tiers: (keywords, points), first tier with any keyword in the lower-cased title wins.
    location_tiers: tuple = (
        (("flamengo",), 40),
        (("botafogo", "gloria", "glória"), 35),
        (("catete", "laranjeiras"), 25),
        (("niteroi", "niterói"), 20),
    )
    location_else: int = 10
    # Amenity groups: (keywords, points), each group counted once, total capped.
    amenity_groups: tuple = (
        (("varanda",), 3),
        (("reformado", "reforma"), 3),
        (("sol da manhã", "sol"), 2),
        (("silencioso", "silêncioso"), 2),
    )
    amenity_cap: int = 10
    # Report and alert parameters.
    top_k: int = 10
    alert_min_score: float = 90.0
    alert_margin: float = 5.0


DEFAULT_PROFILE = ScoringProfile()
