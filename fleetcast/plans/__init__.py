"""The planning jobs; each public job is a function of ``(spark, data_dir)``.

* ``orders``         - deduplicated order feed and the eligible order base.
* ``features``       - trailing-window features at three grains and three run modes.
* ``modelling_sets`` - labelled training and held-out sets, unlabelled scoring set.
* ``utilisation``    - utilisation history, per-cluster models and their use.
* ``ret_model``      - RET regressor: train, validate, save, load, score.
* ``targets``        - current and refreshed throughput targets, overrides, drift.
* ``demand``         - attendance, order volume and riders needed.
* ``allocation``     - rider preferences, scores, budgets and the allocation.
* ``quality``        - null profile, control totals, key checks.
* ``runs``           - run parameters (dates, market, agencies, fleet size).
"""
