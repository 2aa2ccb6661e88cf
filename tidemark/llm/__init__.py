"""Operations that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and the job that
applies it to a stored table.
"""
