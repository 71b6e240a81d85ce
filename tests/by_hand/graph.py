"""Reference implementations of the graph jobs, using adjacency sets."""

from collections import defaultdict

from tests.compare import read_table_records


def build_adjacency(folder):
    """Return all person ids and the person-film adjacency sets, with films keyed `("film", id)`."""
    people = {row["id"] for row in read_table_records(folder, "person")}
    films = {row["id"] for row in read_table_records(folder, "film_work")}
    adjacency = defaultdict(set)
    for credit in read_table_records(folder, "person_film_work"):
        if credit["person_id"] in people and credit["film_work_id"] in films:
            adjacency[credit["person_id"]].add(("film", credit["film_work_id"]))
            adjacency["film", credit["film_work_id"]].add(credit["person_id"])
    return people, dict(adjacency)


def bfs_distances(adjacency, start):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        films = {film for person in frontier for film in adjacency.get(person, ())}
        frontier = {
            person for film in films for person in adjacency[film]
        } - distances.keys()
        depth += 1
    return distances


def collaboration_components(folder):
    people, adjacency = build_adjacency(folder)
    while people:
        members = bfs_distances(adjacency, people.pop())
        people -= members.keys()
        component_id = min(members)
        yield from (
            dict(id=person_id, component=component_id, people=len(members))
            for person_id in members
        )


def collaboration_distance(folder):
    people, adjacency = build_adjacency(folder)
    for request in read_table_records(folder, "search_requests"):
        if request["endpoint"] == "distance" and request["target_id"] in people:
            for person_id, distance in bfs_distances(
                adjacency, request["target_id"]
            ).items():
                yield dict(
                    request_id=request["request_id"], id=person_id, distance=distance
                )


def person_rank(folder):
    people, adjacency = build_adjacency(folder)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(20):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbors)
            for node, neighbors in adjacency.items()
        }
    for person_id in people & adjacency.keys():
        yield dict(
            id=person_id, films=len(adjacency[person_id]), score=scores[person_id]
        )
