"""Feature encoding, training, validation and scoring for classifiers over categorical features.

Both trained and hand-specified logistic models are tables of ``feature``, ``category`` and
``weight``, so every model is stored, inspected and applied in the same way.
"""
