"""Preprocessing, scoring, prediction explanations and model training for DataFrames of decoded images.

An image is stored in four columns: ``height``, ``width``, ``bands`` (``L``, ``RGB``, ``BGR`` or ``RGBA``)
and ``pixels``, which holds one byte per band per pixel in row-major order.
"""
