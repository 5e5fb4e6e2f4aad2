"""Reusable DataFrame operators.

* ``trailing``   - trailing-window statistics at month anchors in one pass.
* ``relational`` - dense spines, cluster lookup, blackout exclusion, join chains.
* ``stats``      - grouped quantiles, winsorising, least squares, fit metrics,
  weighted means, imputation, capping.
* ``overrides``  - keyed overrides of a target from other rows of a group.
* ``ranking``    - exact per-group ranks and top-k without single-task groups.
* ``checks``     - key uniqueness and null profiles.
"""
