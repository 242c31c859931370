"""Reference model for schema matching that processes one catalog at a time using Python sets."""

from __future__ import annotations

from collections import defaultdict


class MatchingModel:
    def __init__(self, columns: list[dict], foreign_keys: list[dict]):
        self.schemas = defaultdict(lambda: defaultdict(dict))
        for row in sorted(
            columns,
            key=lambda row: (
                row["table_role"] != "fact",
                row["table_ord"],
                row["column_ord"],
            ),
        ):
            schema = self.schemas[row["catalog_id"], row["schema_name"]]
            schema[row["table_name"]][row["column_name"]] = row["data_type"]
        self.sources = {
            catalog: tables
            for (catalog, name), tables in self.schemas.items()
            if name == "landing"
        }
        self.stars = [star for star in self.schemas if star[1] != "landing"]
        self.parents = defaultdict(set)
        self.neighbours = defaultdict(set)
        for fk in foreign_keys:
            catalog, child, parent = (
                fk["catalog_id"],
                fk["child_table"],
                fk["parent_table"],
            )
            if child != parent:
                self.parents[catalog, child].add(parent)
                self.neighbours[catalog, child].add(parent)
                self.neighbours[catalog, parent].add(child)

    def score(self, star, target: str, source: str) -> int:
        return len(
            self.schemas[star][target].keys() & self.sources[star[0]][source].keys()
        )

    def paths(self, star) -> dict[str, list[str]]:
        """Return the shortest path from the fact source to each reachable table, breaking ties lexicographically.

        The first entry is the fact source itself.
        """
        fact = next(iter(self.schemas[star]))
        frontier = [
            [table] for table in self.sources[star[0]] if self.score(star, fact, table)
        ][:1]
        paths = {}
        while frontier:
            new_paths = [
                path
                for path in sorted(frontier)
                if paths.setdefault(path[-1], path) is path
            ]
            frontier = [
                [*path, table]
                for path in new_paths
                for table in self.neighbours[star[0], path[-1]]
            ]
        return paths

    def owners(self, star) -> dict[str, tuple[str, str]]:
        """Map source tables to their assigned (dimension, role). The result may still include the fact source."""
        paths, assignments = self.paths(star), {}
        for dimension in list(self.schemas[star])[1:]:
            candidates = [
                (-self.score(star, dimension, t), len(path), t)
                for t, path in paths.items()
                if t not in assignments
            ]
            if candidates and min(candidates)[0]:
                assignments[min(candidates)[2]] = (dimension, "main")
        for main_table, (dimension, _) in list(assignments.items()):
            for table in self.neighbours[star[0], main_table]:
                assignments.setdefault(table, (dimension, "related"))
        return assignments

    def mapping(self):
        for star in self.stars:
            (fact, *dimensions), fact_source = self.schemas[star], next(
                iter(self.paths(star)), None
            )
            if fact_source is None:
                yield *star, fact, None, "unmatched", None
                continue
            assignments = {**self.owners(star), fact_source: (fact, "fact")}
            yield from (
                (*star, target, table, role, self.score(star, target, table))
                for table, (target, role) in assignments.items()
            )
            matched_targets = {target for target, _ in assignments.values()}
            yield from (
                (*star, dimension, None, "unmatched", None)
                for dimension in dimensions
                if dimension not in matched_targets
            )

    def ancestors(self, catalog, table: str) -> set[str]:
        visited, stack = set(), [table]
        while stack:
            new_parents = self.parents[catalog, stack.pop()] - visited
            visited |= new_parents
            stack += new_parents
        return visited

    def load_order(self):
        for catalog, tables in self.sources.items():
            levels = {}
            for level in range(len(tables)):
                levels |= {
                    t: level
                    for t in tables
                    if t not in levels and self.parents[catalog, t] <= levels.keys()
                }
            yield from (
                (
                    catalog,
                    table,
                    levels.get(table),
                    table in self.ancestors(catalog, table),
                )
                for table in tables
            )
