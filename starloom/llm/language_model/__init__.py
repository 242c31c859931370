"""Corpus-scale training and scoring of a hierarchical Pitman-Yor language model (Teh, ACL 2006).

``corpus`` encodes documents as blocks of token ids, ``training`` fits the model by Gibbs sampling, and ``scoring``
applies it. ``seating`` implements the Chinese restaurant process, and ``parcels`` shuffles packed records between tasks.
"""
