"""Natural-language paragraphs written for the tests. Only the first four languages appear in the sample tables."""

SUPPORTED_LANGUAGE_PARAGRAPHS = {
    "en": [
        "The city council met on Tuesday to discuss the budget for next year. Most of the members agreed that the old"
        " bridge over the river should be repaired before the winter, but nobody could say where the money was to "
        "come from.",
        "Photosynthesis is the process by which plants turn light into chemical energy. It takes place in the leaves,"
        " where water and carbon dioxide are combined to form sugar, and oxygen is released into the air.",
        "To make the soup, chop two onions and fry them in a little butter until they are soft. Add the carrots and "
        "the stock, and let it simmer for half an hour. Serve it with fresh bread and a spoonful of cream.",
        "Our database cluster went down last night because a backup job filled up every disk. We have moved that job "
        "to another machine, and we will add an alarm so that this kind of problem is noticed much earlier.",
    ],
    "de": [
        "Der Stadtrat traf sich am Dienstag, um den Haushalt für das nächste Jahr zu beraten. Die meisten Mitglieder "
        "waren sich einig, dass die alte Brücke vor dem Winter repariert werden muss, aber das Geld ist nicht da.",
    ],
    "fr": [
        "Le conseil municipal s'est réuni mardi pour discuter du budget de l'année prochaine. La plupart des membres "
        "pensent que le vieux pont doit être réparé avant l'hiver, mais personne ne sait d'où viendra l'argent.",
    ],
    "es": [
        "El ayuntamiento se reunió el martes para hablar del presupuesto del año que viene. La mayoría de los "
        "miembros cree que hay que reparar el puente viejo antes del invierno, pero nadie sabe de dónde saldrá el "
        "dinero.",
    ],
}

UNSUPPORTED_LANGUAGE_PARAGRAPHS = {
    "it": [
        "Il consiglio comunale si è riunito martedì per discutere il bilancio del prossimo anno. La maggior parte dei"
        " membri ritiene che il vecchio ponte debba essere riparato prima dell'inverno, ma nessuno sa dove trovare i "
        "soldi.",
        "Per preparare la zuppa, tritate due cipolle e fatele rosolare in poco burro finché non sono morbide. "
        "Aggiungete le carote e il brodo e lasciate cuocere per mezz'ora. Servite con pane fresco e un cucchiaio di "
        "panna.",
    ],
    "nl": [
        "De gemeenteraad kwam dinsdag bijeen om de begroting voor volgend jaar te bespreken. De meeste leden vonden "
        "dat de oude brug voor de winter hersteld moet worden, maar niemand wist waar het geld vandaan moest komen.",
        "Fotosynthese is het proces waarbij planten licht omzetten in chemische energie. Het vindt plaats in de "
        "bladeren, waar water en koolstofdioxide samen suiker vormen en er zuurstof aan de lucht wordt afgegeven.",
    ],
    "pl": [
        "Rada miasta zebrała się we wtorek, aby omówić budżet na przyszły rok. Większość radnych uznała, że stary "
        "most na rzece trzeba naprawić przed zimą, ale nikt nie potrafił powiedzieć, skąd wziąć na to pieniądze.",
    ],
    "fi": [
        "Kaupunginvaltuusto kokoontui tiistaina keskustelemaan ensi vuoden talousarviosta. Useimpien jäsenten "
        "mielestä vanha silta on korjattava ennen talvea, mutta kukaan ei osannut sanoa, mistä rahat siihen saadaan.",
    ],
}
