"""Distributed training and inference for popularity, audio and track age models."""
