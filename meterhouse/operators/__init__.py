"""Generic DataFrame operators, independent of the taxi domain.

All are designed for data skew, where one key may hold a third of all rows. They either
pre-aggregate a key's rows before the shuffle or split them into chunks of bounded size.
"""
