"""landfall"""
